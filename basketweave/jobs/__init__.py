"""Batch jobs that read and write directories. Each can be interrupted at any point and safely rerun."""
