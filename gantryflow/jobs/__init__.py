"""Batch jobs that store their results and can be rerun or resumed safely."""
