"""Column expressions: tokenizers, record formats and vector arithmetic."""
