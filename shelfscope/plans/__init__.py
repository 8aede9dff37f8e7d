"""Jobs that bind the operators to stored tables and write their outputs."""
