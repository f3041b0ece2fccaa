"""Star schema queries over a warehouse of either layout."""
