"""Composite jobs: the shared analysis context, report bundles, period reports and the batch run."""
