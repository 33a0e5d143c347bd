"""Readers and writers: feed lines, keyed tables and exported daily documents."""
