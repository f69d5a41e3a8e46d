"""Readers and writers. Every path is a Hadoop file system URI, local or remote."""
