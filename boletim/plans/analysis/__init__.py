"""Analytics jobs for schools, enrolments, classes and facilities."""
