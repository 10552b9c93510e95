"""DataFrame → DataFrame operators of the Silver, Gold and serving layers."""
