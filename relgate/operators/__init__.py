"""Generic DataFrame operators; they know nothing about the business domains."""
