"""The data model: raw tables cleaned to stable schemas (silver), then modelled as a star schema (gold)."""
