"""Sources and sinks: declared-schema readers, the seed bundle and the table store."""
