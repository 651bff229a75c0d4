"""Column functions: string hashing, truncating means, share remarks, text splitting."""
