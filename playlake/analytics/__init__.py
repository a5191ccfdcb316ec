"""Reports on accounts, apps, the catalog and ratings."""
