"""End-to-end batch jobs. Each job publishes its results to an output folder."""
