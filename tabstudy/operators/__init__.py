"""Schema-agnostic DataFrame operators: cleaning, profiling, splitting, encoding,
scaling, model fitting, tuning and evaluation."""
