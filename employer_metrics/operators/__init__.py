"""Table operators: lazy ``DataFrame -> DataFrame`` functions over company records."""
