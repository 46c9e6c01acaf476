"""Models composed from the operators: silver, gold, journey and reports."""
