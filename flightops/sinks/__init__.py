"""Writers: labelled text lines and CSV with a header."""
from flightops.sinks.text import labelled_lines, read_lines, write_labelled_text

__all__ = ["labelled_lines", "read_lines", "write_labelled_text"]
