"""DataFrame operators over the catalog, the message log and their stores."""
