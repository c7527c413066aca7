"""DataFrame-to-DataFrame operators over the access log."""
