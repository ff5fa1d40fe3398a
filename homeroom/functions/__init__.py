"""Business rules as column expressions: ``Column`` in, ``Column`` out."""
