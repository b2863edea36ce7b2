"""Readers and writers: the line tables, parsed inputs and the text report layouts."""
