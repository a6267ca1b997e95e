"""Zone pipelines, lake builds, reports and model training built from the operators."""
