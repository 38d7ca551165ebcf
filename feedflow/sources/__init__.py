"""Sources: recorded tables, topics (Kafka or offline) and HTTP fetches on executors."""
