"""Small numpy helpers that tasks apply to pictures: decoding and geometry."""
