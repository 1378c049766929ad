"""DataFrame transformations that are independent of storage and of any specific vault."""
