"""Batch jobs that read and write folders, intended to be run by a scheduler."""
