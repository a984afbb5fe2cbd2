"""Request planning: endpoint definitions, slicing and checkpoint coverage."""
