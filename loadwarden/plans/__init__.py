"""Load planning: requirements, validation and execution order of requested loads."""
