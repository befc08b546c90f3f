"""Writers that publish results atomically."""
