"""Where data comes from and goes to: source tables, the lake, feed pages and staging."""
