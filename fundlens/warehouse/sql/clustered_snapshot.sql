FROM companies
