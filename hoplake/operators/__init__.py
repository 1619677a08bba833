"""Generic DataFrame operators with no brewery or workflow domain logic."""
