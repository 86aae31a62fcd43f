"""Machine learning jobs that train on historical data to automate manual decisions."""
