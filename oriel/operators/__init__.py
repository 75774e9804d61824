"""DataFrame-to-DataFrame operators that the jobs in ``oriel.plans`` compose."""
