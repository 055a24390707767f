"""Raw attack record processing: stable ids, normalized tables and review queues."""
