"""Generic distributed DataFrame operators, independent of the adverse event domain."""
