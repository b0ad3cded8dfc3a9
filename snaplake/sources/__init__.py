"""Sources: the tables of a lake folder, part manifests, downloads, zip archives, JSON-lines readers."""
