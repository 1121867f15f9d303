"""Jobs that detect data quality issues in staging and measure their impact on the metrics."""
