"""File operation plans, stored as tables for review before anything is moved or deleted."""
