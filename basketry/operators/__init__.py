"""DataFrame-to-DataFrame operators: baskets, mining, rules, recommendation, sketches."""
