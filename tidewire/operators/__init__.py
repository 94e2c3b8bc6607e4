"""Table operators: ``DataFrame -> DataFrame`` steps of the pipeline."""
