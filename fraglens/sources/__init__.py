"""Inputs and outputs: declared-schema table loading, the CSV landing area, typed
feed tables with quarantine, and result sinks."""
