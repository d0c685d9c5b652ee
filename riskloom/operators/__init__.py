"""DataFrame -> DataFrame operators: labels, ordering, splits, cleaning,
encoders, feature selection and scaling, metrics and profiling."""
