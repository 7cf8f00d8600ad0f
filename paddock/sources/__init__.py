"""Raw delivery readers (tables or dated files) and catalog registration."""
