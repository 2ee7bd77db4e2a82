"""Table loading, cleaned inputs, file formats and message decoding."""
