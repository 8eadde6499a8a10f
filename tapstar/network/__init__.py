"""Transit network analysis: stop hierarchy, change history, geography and rail key resolution."""
