"""The user-facing jobs: each returns one lazy DataFrame over all days and bands."""
