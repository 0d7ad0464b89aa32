"""The retail data flow: field mappings, silver builds, rules, marts and runs."""
