"""Functions that Spark has no built-in for: strictly typed JSON, tool call parsing, and in-task vector math."""
