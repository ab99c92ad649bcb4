"""The jobs: each is a function of (spark, data_dir) built from the operators, plus the reference SQL that states its result."""
