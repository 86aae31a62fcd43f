"""Python code that renders documents and writes them to storage on the executors."""
