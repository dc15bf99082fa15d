"""Jobs that combine sources, operators and storage: data loading, the analysis tables and the loan default study."""
