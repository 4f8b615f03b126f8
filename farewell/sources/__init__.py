"""Readers and writers for the files the jobs exchange."""

__all__ = [
    
    
    
]
