"""DataFrame-to-DataFrame operators: refine, indicators and audits."""
