"""Jobs built from the operators: loads, marts, detection and reports."""
