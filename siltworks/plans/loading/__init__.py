"""Jobs that load extracted text into typed tables."""
