"""End-to-end batch jobs that read a landing folder and publish tables."""
