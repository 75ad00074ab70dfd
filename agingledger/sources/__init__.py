"""Sources and sinks: delivered documents, landing batches and their schemas."""
