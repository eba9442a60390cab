"""Spark SQL expression builders for parsing and converting individual values.

The builders take and return SQL strings. A wide table needs hundreds of these expressions, and passing Spark
one string is much faster than composing each from ``Column`` calls. All of them use built-in expressions that
run in the JVM, give the same result with ANSI mode on or off, and never raise on invalid input.
"""
