"""The catalogue jobs, composed from folio's functions, operators, sources
and sinks."""
