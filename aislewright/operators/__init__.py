"""DataFrame transformations. They are independent of I/O paths and accept any DataFrame with the required columns."""
