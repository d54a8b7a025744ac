"""Feed schemas, typed readers and table writers."""
