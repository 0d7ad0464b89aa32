"""Reading and writing tables: inputs, versioned table folders and landed envelopes."""
