"""Report operators: DataFrame-to-DataFrame functions over the raw or cleaned rows."""
