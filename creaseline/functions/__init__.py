"""Column expressions shared by all plans. They all run natively in the JVM, without Python UDFs."""
