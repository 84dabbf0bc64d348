"""Column expressions shared by all jobs. They run in the JVM and ignore the session time zone."""
