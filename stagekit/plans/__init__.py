"""Plans for staging targets: type rules, catalog descriptors and target column lists."""
